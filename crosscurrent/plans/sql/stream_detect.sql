SELECT * FROM {{score_ticks}}
