SELECT input_name, verdict, count(*) AS n_lines, min(line_no) AS first_line_no
FROM judged_lines GROUP BY ALL
