SELECT * EXCLUDE (held_out) FROM side_by_side
