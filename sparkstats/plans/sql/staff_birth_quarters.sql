-- Year and quarter of valid YYYY-MM-DD birth dates.
SELECT name, birth_date,
       CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(birth_date, '%Y-%m-%d') IS NOT NULL
            THEN year(try_strptime(birth_date, '%Y-%m-%d')) || 'Q' || ((month(try_strptime(birth_date, '%Y-%m-%d')) + 2) // 3) END AS quarter
FROM staff
