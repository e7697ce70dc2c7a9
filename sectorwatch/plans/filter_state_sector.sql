-- Served rows of CA (trailing blanks ignored) and BUS.
SELECT event_counts, state, monthyear, year, actor1type1code, goldsteinscale_norm_sum, confidence_sum FROM served_trends WHERE rtrim(state) = 'CA' AND actor1type1code = 'BUS'
