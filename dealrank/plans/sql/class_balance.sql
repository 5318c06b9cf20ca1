WITH rows AS (
    SELECT DISTINCT ON (orgnr, year) year, deal_next_year FROM deal_training
),
splits AS (SELECT * FROM (VALUES ('all', 0), ('train', 1), ('test', 2)) s(split, pos)),
counted AS (
    SELECT s.split, s.pos,
           count(r.year) AS n_rows,
           count(r.year) FILTER (WHERE r.deal_next_year = 1) AS n_positive
    FROM splits s
    LEFT JOIN rows r
      ON s.split = 'all' OR (s.split = 'train' AND r.year < 2021) OR (s.split = 'test' AND r.year >= 2021)
    GROUP BY s.split, s.pos
)
SELECT split, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_positive AS BIGINT) AS n_positive,
       coalesce(n_positive / nullif(n_rows, 0), 0.0) AS positive_share
FROM counted ORDER BY pos
