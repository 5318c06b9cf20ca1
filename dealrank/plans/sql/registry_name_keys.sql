-- exact-lookup key: parenthesised clauses (with the space before) removed, stripped, lower-case
SELECT orgnr, row_no, name,
       lower(regexp_replace(regexp_replace(coalesce(name, ''), '[\s\p{Z}]*\([^)]*\)', '', 'g'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
           AS name_key
FROM registry
