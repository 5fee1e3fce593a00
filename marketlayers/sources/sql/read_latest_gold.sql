FROM latest_top20
