-- Served rows from 2018-01-01 to 2018-12-01 inclusive.
SELECT event_counts, state, monthyear, year, actor1type1code, goldsteinscale_norm_sum, confidence_sum FROM served_trends WHERE monthyear BETWEEN DATE '2018-01-01' AND DATE '2018-12-01'
