SELECT reading_id, [x0, x1, x2] AS features, voltage, if(held_out, 'test', 'train') AS split_name FROM complete
