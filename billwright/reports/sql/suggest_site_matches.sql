-- Every unlisted code against every listed one. levenshtein counts bytes, so it only narrows the
-- pairs; an edit of one character is then looked for at each position.
WITH spelled AS (
    SELECT site,
        translate(trim(site, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            AS code,
        count(*) FILTER (NOT listed) AS invoice_count, bool_or(listed) AS listed
    FROM (
        SELECT site, false AS listed FROM invoices WHERE site NOT IN ('', 'nan', 'NaN')
        UNION ALL SELECT site, true FROM site_master WHERE site IS NOT NULL
    )
    GROUP BY site
),
candidates AS (
    SELECT u.site, k.site AS candidate, (u.code <> k.code)::INT AS distance
    FROM spelled u, spelled k
    WHERE NOT u.listed AND k.listed AND CASE WHEN levenshtein(u.code, k.code) <= 4 THEN
        list_bool_or(list_transform(range(length(u.code) + 1), lambda same:
            left(u.code, same) = left(k.code, same) AND (
                u.code[same + 2:] IN (k.code[same + 1:], k.code[same + 2:])
                OR u.code[same + 1:] = k.code[same + 2:])))
    END
    QUALIFY distance = min(distance) OVER (PARTITION BY u.site)
)
SELECT site, invoice_count, min(candidate) AS suggested_site, min(distance) AS distance,
    count(candidate) AS candidate_count
FROM spelled
LEFT JOIN candidates USING (site)
WHERE NOT listed
GROUP BY ALL
