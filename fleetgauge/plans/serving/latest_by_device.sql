SELECT *, (epoch_us(max(window_end) OVER ()) - epoch_us(window_end)) // 60000000 AS minutes_behind
FROM $newest_results
