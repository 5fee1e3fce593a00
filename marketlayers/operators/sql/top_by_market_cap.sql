SELECT * EXCLUDE (position), position FROM unrounded_top20
