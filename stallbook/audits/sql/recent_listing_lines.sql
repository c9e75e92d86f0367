-- Uses: weighted_lines
SELECT * FROM weighted_lines
