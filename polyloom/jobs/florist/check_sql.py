"""Reference DuckDB SQL for the florist jobs, kept simple and used to compute expected results in tests."""

_VALIDATION_CTES = """
checked_flowers AS (
    SELECT *, list_filter([
        if(nombre_flor IS NULL, 'required:nombre_flor', NULL),
        if(nombre_cientifico IS NULL, 'required:nombre_cientifico', NULL),
        if(coste_unitario IS NULL, 'required:coste_unitario', NULL),
        if(temporada IS NULL, 'required:temporada', NULL),
        if(length(nombre_flor) > 20, 'size:nombre_flor', NULL),
        if(length(nombre_cientifico) > 30, 'size:nombre_cientifico', NULL),
        if(abs(coste_unitario) >= 100, 'size:coste_unitario', NULL),
        if(length(temporada) > 1, 'size:temporada', NULL),
        if(length(flor_sustituta) > 20, 'size:flor_sustituta', NULL),
        if(coste_unitario < 0, 'check:coste_unitario', NULL),
        if(temporada NOT IN ('P', 'V', 'O', 'I'), 'check:temporada', NULL),
        if(flor_sustituta = nombre_flor, 'check:flor_sustituta', NULL)
    ], lambda rule: rule IS NOT NULL) AS rules
    FROM (
        SELECT nullif(COLUMNS(* EXCLUDE (coste_unitario)), '') AS "\\0", coste_unitario FROM flowers
    )
),
checked_bouquets AS (
    SELECT *, list_filter([
        if(referencia IS NULL, 'required:referencia', NULL),
        if(nombre_ramo IS NULL, 'required:nombre_ramo', NULL),
        if(disponible_desde IS NULL, 'required:disponible_desde', NULL),
        if(disponible_hasta IS NULL, 'required:disponible_hasta', NULL),
        if(precio IS NULL, 'required:precio', NULL),
        if(length(referencia) > 12, 'size:referencia', NULL),
        if(length(nombre_ramo) > 40, 'size:nombre_ramo', NULL),
        if(abs(precio) >= 1000, 'size:precio', NULL),
        if(precio < 0, 'check:precio', NULL),
        if(disponible_hasta <= disponible_desde OR date_diff('year', disponible_desde, disponible_hasta) > 0,
           'check:disponible_hasta', NULL)
    ], lambda rule: rule IS NOT NULL) AS rules
    FROM (
        SELECT * REPLACE (nullif(referencia, '') AS referencia, nullif(nombre_ramo, '') AS nombre_ramo)
        FROM bouquets
    )
),
checked_bunches AS (
    SELECT *, list_filter([
        if(ramo IS NULL, 'required:ramo', NULL),
        if(flor IS NULL, 'required:flor', NULL),
        if(unidades IS NULL, 'required:unidades', NULL),
        if(length(ramo) > 12, 'size:ramo', NULL),
        if(length(flor) > 20, 'size:flor', NULL),
        if(abs(unidades) >= 1000, 'size:unidades', NULL),
        if(unidades < 1, 'check:unidades', NULL)
    ], lambda rule: rule IS NOT NULL) AS rules
    FROM (SELECT nullif(ramo, '') AS ramo, nullif(flor, '') AS flor, unidades FROM bunches)
)
"""

FLORIST_ROW_VIOLATIONS = f"""
WITH {_VALIDATION_CTES}
SELECT 'bunches' AS table_name, ramo AS key_1, flor AS key_2, unnest(rules) AS rule FROM checked_bunches
UNION ALL SELECT 'flowers', nombre_flor, NULL, unnest(rules) FROM checked_flowers
UNION ALL SELECT 'bouquets', referencia, NULL, unnest(rules) FROM checked_bouquets
"""

FLORIST_CATALOGUE_LOAD = f"""
WITH RECURSIVE {_VALIDATION_CTES},
keyed_flowers AS (
    SELECT *, CASE WHEN rules <> [] THEN 'invalid'
                   WHEN count_if(rules = []) OVER (PARTITION BY nombre_flor) > 1 THEN 'duplicate' END AS fault
    FROM (SELECT DISTINCT * FROM checked_flowers)
),
sound AS (SELECT nombre_flor, flor_sustituta FROM keyed_flowers WHERE fault IS NULL),
lost AS (
    SELECT nombre_flor AS name FROM sound WHERE flor_sustituta NOT IN (SELECT nombre_flor FROM sound)
    UNION SELECT nombre_flor FROM sound JOIN lost ON flor_sustituta = name
),
judged_flowers AS (
    SELECT nombre_flor, coalesce(fault, if(nombre_flor IN (FROM lost), 'orphan', 'accepted')) AS outcome
    FROM keyed_flowers
),
judged_bouquets AS (
    SELECT referencia,
           CASE WHEN rules <> [] THEN 'invalid'
                WHEN count_if(rules = []) OVER (PARTITION BY referencia) > 1 THEN 'duplicate'
                WHEN count_if(rules = []) OVER (PARTITION BY nombre_ramo) > 1 THEN 'duplicate'
                ELSE 'accepted' END AS outcome
    FROM (SELECT DISTINCT * FROM checked_bouquets)
)
SELECT 'bunches' AS table_name, ramo AS key_1, flor AS key_2,
       CASE WHEN rules <> [] THEN 'invalid'
            WHEN count_if(rules = []) OVER (PARTITION BY ramo, flor) > 1 THEN 'duplicate'
            WHEN ramo NOT IN (SELECT referencia FROM judged_bouquets WHERE outcome = 'accepted') THEN 'orphan'
            WHEN flor NOT IN (SELECT nombre_flor FROM judged_flowers WHERE outcome = 'accepted') THEN 'orphan'
            ELSE 'accepted' END AS outcome
FROM (SELECT DISTINCT * FROM checked_bunches)
UNION ALL SELECT 'flowers', nombre_flor, NULL, outcome FROM judged_flowers
UNION ALL SELECT 'bouquets', referencia, NULL, outcome FROM judged_bouquets
"""

FLORIST_KEY_VIOLATIONS = """
SELECT *, count(*) AS row_count FROM (
    SELECT 'bunches_pk' AS key_name, ramo AS key_1, flor AS key_2 FROM bunches WHERE flor <> ''
    UNION ALL SELECT 'flowers_pk', nombre_flor, NULL FROM flowers
    UNION ALL SELECT 'bouquets_pk', referencia, NULL FROM bouquets
    UNION ALL SELECT 'bouquets_name', nombre_ramo, NULL FROM bouquets
) WHERE key_1 <> '' GROUP BY ALL HAVING count(*) > 1
"""

FLORIST_ORPHANS = """
SELECT *, count(*) AS child_rows FROM (
    SELECT 'bunches.flor' AS child_column, flor AS missing_value
    FROM bunches ANTI JOIN flowers ON flor = nombre_flor
    UNION ALL SELECT 'bunches.ramo', ramo FROM bunches ANTI JOIN bouquets ON ramo = referencia
    UNION ALL SELECT 'flowers.flor_sustituta', child.flor_sustituta
    FROM flowers child ANTI JOIN flowers parent ON child.flor_sustituta = parent.nombre_flor
) WHERE missing_value <> '' GROUP BY ALL
"""

BOUQUET_DELETE_CASCADE = """
SELECT * FROM bunches ANTI JOIN bouquets ON ramo = referencia AND disponible_hasta < '2020-01-01'
"""

FLOWER_DELETE_SET_NULL = """
WITH deleted AS (SELECT nombre_flor AS name FROM flowers ANTI JOIN bunches ON flor = nombre_flor)
SELECT * REPLACE (if(flor_sustituta IN (FROM deleted), NULL, flor_sustituta) AS flor_sustituta)
FROM flowers ANTI JOIN deleted ON nombre_flor = name
"""

FLOWER_DELETE_RESTRICT = """
SELECT temporada, count(DISTINCT nombre_flor) AS requested_flowers, count(DISTINCT flor) AS blocked_flowers,
       count(flor) AS blocking_rows, count(flor) > 0 AS refused
FROM (SELECT DISTINCT temporada, nombre_flor FROM flowers WHERE temporada IS NOT NULL)
LEFT JOIN bunches ON flor = nombre_flor
GROUP BY temporada
"""

UNDERPRICED_BOUQUETS = """
SELECT referencia, nombre_ramo, precio, total_cost
FROM bouquets JOIN (
    SELECT ramo, sum(unidades * cost)::DECIMAL(29, 5) AS total_cost
    FROM bunches JOIN (SELECT nombre_flor, max(coste_unitario) AS cost FROM flowers GROUP BY ALL)
         ON flor = nombre_flor
    GROUP BY ALL
) ON ramo = referencia
WHERE precio <= total_cost
"""

FLOWER_SUBSTITUTE_CHAINS = """
WITH RECURSIVE named AS (SELECT DISTINCT * FROM flowers WHERE nombre_flor <> ''),
walks AS (
    SELECT nombre_flor AS flower, [nombre_flor] AS path FROM named
    UNION
    SELECT flower, list_append(path, flor_sustituta) FROM walks JOIN named ON nombre_flor = path[-1]
    WHERE NOT list_contains(path, flor_sustituta)
),
options AS (
    SELECT flower, temporada AS season, path[-1] AS replacement, (len(path) - 1)::INT AS hops
    FROM walks JOIN named ON nombre_flor = path[-1]
    QUALIFY row_number() OVER (PARTITION BY flower, temporada ORDER BY len(path), path[-1]) = 1
)
SELECT * FROM (SELECT DISTINCT nombre_flor AS flower, unnest(['P', 'V', 'O', 'I']) AS season FROM named)
LEFT JOIN options USING (flower, season)
"""
