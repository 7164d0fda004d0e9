SELECT * EXCLUDE (received_at, held_out) FROM side_by_side
