WITH keyed AS (
    SELECT orgnr, row_no,
           lower(regexp_replace(regexp_replace(coalesce(name, ''), '[\s\p{Z}]*\([^)]*\)', '', 'g'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
               AS name_key
    FROM registry
),
idx AS (SELECT name_key, arg_min(orgnr, row_no) AS orgnr FROM keyed WHERE name_key <> '' GROUP BY name_key)
SELECT d.src_file, d.src_row, d.target_company, d.announced_date, d.completed_date, d.acquirer,
       d.deal_value_mnok, d.stake, d.deal_status, d.description,
       i.orgnr, i.orgnr IS NOT NULL AS orgnr_match_found
FROM deals d
LEFT JOIN idx i
  ON i.name_key = lower(regexp_replace(regexp_replace(coalesce(d.target_company, ''), '[\s\p{Z}]*\([^)]*\)', '', 'g'),
                                       '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
