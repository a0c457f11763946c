-- Every row and review phrase that its description holds.
SELECT internal_id, phrase, document_number, site, description
FROM invoices, unnest(['parking lot', 'quarterly sweeping']) phrases(phrase)
WHERE contains(lower(regexp_replace(description, '[^[:ascii:]]', '?', 'g')), phrase)
