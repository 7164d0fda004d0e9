SELECT * FROM scored_sample
