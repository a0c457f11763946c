-- Every total on a PO without lines against every PO that has a line for its site.
-- uses: site_totals, parse_po_lines
WITH unfetched AS (
    SELECT * FROM site_totals WHERE po_number NOT IN (SELECT po_number FROM parse_po_lines)
),
pairs AS (
    SELECT DISTINCT site, u.po_number, l.po_number AS candidate,
        list_transform([u.po_number, l.po_number], lambda code: translate(trim(code, ' '),
            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')) AS codes,
        codes[1] AS typed, codes[2] AS known
    FROM unfetched u
    JOIN parse_po_lines l ON l.site_key = u.site[1:4]
),
candidates AS (
    SELECT site, po_number, candidate, (typed <> known)::INT AS distance
    FROM pairs
    WHERE list_bool_or(list_transform(range(length(typed) + 1), lambda same:
        left(typed, same) = left(known, same) AND (
            typed[same + 2:] IN (known[same + 1:], known[same + 2:])
            OR typed[same + 1:] = known[same + 2:])))
    QUALIFY distance = min(distance) OVER (PARTITION BY site, po_number)
)
SELECT site, po_number, invoice_count, site_total, min(candidate) AS suggested_po,
    min(distance) AS distance, count(candidate) AS candidate_count
FROM unfetched
LEFT JOIN candidates USING (site, po_number)
GROUP BY ALL
