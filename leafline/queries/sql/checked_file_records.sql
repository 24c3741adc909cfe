-- Every record of the sound landed files, parsed, with the numbers of the rules it breaks.
WITH numbered AS (
    SELECT *, list_transform(
        [observation_id, site_id, individual_id, phenophase_id, latitude, longitude, day_of_year, phenophase_status],
        lambda t: CASE
            WHEN t = 'true' THEN 1
            WHEN t = 'false' THEN 0
            WHEN regexp_full_match(t, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                THEN try_cast(trim(t) AS DOUBLE)
        END) AS number,
        CASE WHEN regexp_full_match(observation_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN try_cast(observation_date AS DATE) END AS any_date
    FROM scan_observations
), typed AS (
    SELECT *,
        list_transform(number[1:4], lambda x: IF(x = floor(x) AND x BETWEEN 0 AND 2147483647, x, NULL)::INT) AS id,
        IF(any_date BETWEEN DATE '1677-09-22' AND DATE '2262-04-11', any_date, NULL) AS day
    FROM numbered
)
SELECT tile, species_id, src_file, src_pos, path, observation_id AS raw_id,
    coalesce((number[1] + 0.0)::VARCHAR, 'text ' || observation_id) AS identity,
    id[4]::BIGINT AS phenophase_id, id[1] AS observation_id, id[2] AS site_id, id[3] AS individual_id,
    number[5] AS latitude, number[6] AS longitude, day AS observation_date, number[7] AS day_of_year,
    number[8] AS phenophase_status,
    list_filter([
        IF(id[1] IS NULL, 1, 0),
        IF(id[2] IS NULL, 2, 0),
        IF(id[3] IS NULL, 3, 0),
        IF(number[5] BETWEEN 24.396308::DOUBLE AND 49.384358::DOUBLE, 0, 4),
        IF(number[6] BETWEEN -124.848974::DOUBLE AND -66.885444::DOUBLE, 0, 5),
        IF(number[7] BETWEEN 1 AND 366, 0, 6),
        IF(day IS NULL, 7, 0),
        IF(day IS NULL OR number[7] = dayofyear(day), 0, 8),
        IF(number[8] IN (-1, 0, 1), 0, 9)
    ], lambda rule: rule > 0) AS broken
FROM typed
