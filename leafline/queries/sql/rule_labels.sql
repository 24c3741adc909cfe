-- How reports name the nine rules.
SELECT * FROM (VALUES
    (1, 'invalid ''observation_id'''),
    (2, 'invalid ''site_id'''),
    (3, 'invalid ''individual_id'''),
    (4, 'invalid latitude'),
    (5, 'invalid longitude'),
    (6, 'invalid day_of_year'),
    (7, 'invalid ''observation_date'''),
    (8, '''day_of_year'' mismatch'),
    (9, 'invalid ''phenophase_status''')
) AS labels(rule, issue)
