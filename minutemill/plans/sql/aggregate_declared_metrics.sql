-- with: declared_points
SELECT measurement, series, window_start, value_long, value_double FROM declared_points
