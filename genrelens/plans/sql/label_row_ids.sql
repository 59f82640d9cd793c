-- Dense row numbers per label file in line order; copies of a line take consecutive numbers.
WITH per AS (
  SELECT label_file, line_no, count(*) AS copies, min(review_index) AS ri FROM label_rows GROUP BY ALL
)
SELECT label_file, line_no,
       sum(copies) OVER (PARTITION BY label_file ORDER BY line_no) - copies + 1 AS first_row,
       CAST(copies AS INTEGER) AS copies,
       coalesce(ri = sum(copies) OVER (PARTITION BY label_file ORDER BY line_no) - copies + 1, false) AS row_id_matches
FROM per
