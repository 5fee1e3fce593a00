FROM revised_silver
