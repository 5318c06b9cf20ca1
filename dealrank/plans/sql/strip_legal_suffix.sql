-- lower-case, then ' as', ' asa', ' ab', ' oy', ' oyj' each removed once in that order, then strip
SELECT row_no, company_name, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(company_name, '')), ' as$', ''), ' asa$', ''), ' ab$', ''), ' oy$', ''), ' oyj$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS base_name
FROM companies
