FROM top20
