SELECT DISTINCT orgnr, year, CASE WHEN year < 2021 THEN 'train' ELSE 'test' END AS split
FROM deal_training
