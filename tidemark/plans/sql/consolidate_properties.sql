WITH g AS (
    SELECT address, mls_no, max(datetime)::TIMESTAMP AS last_update, count(*) AS n_obs
    FROM legacy_history GROUP BY address, mls_no),
m_pid AS (
    SELECT address, mls_no, pid FROM (
        SELECT address, mls_no, pid,
               row_number() OVER (PARTITION BY address, mls_no ORDER BY count(*) DESC, pid) AS rn
        FROM legacy_history WHERE pid IS NOT NULL GROUP BY address, mls_no, pid)
    WHERE rn = 1),
m_type AS (
    SELECT address, mls_no, type FROM (
        SELECT address, mls_no, type,
               row_number() OVER (PARTITION BY address, mls_no ORDER BY count(*) DESC, type) AS rn
        FROM legacy_history WHERE type IS NOT NULL GROUP BY address, mls_no, type)
    WHERE rn = 1),
m_style AS (
    SELECT address, mls_no, style FROM (
        SELECT address, mls_no, style,
               row_number() OVER (PARTITION BY address, mls_no ORDER BY count(*) DESC, style) AS rn
        FROM legacy_history WHERE style IS NOT NULL GROUP BY address, mls_no, style)
    WHERE rn = 1),
m_sqft_mla AS (
    SELECT address, mls_no, sqft_mla FROM (
        SELECT address, mls_no, sqft_mla,
               row_number() OVER (PARTITION BY address, mls_no ORDER BY count(*) DESC, sqft_mla) AS rn
        FROM legacy_history WHERE sqft_mla IS NOT NULL GROUP BY address, mls_no, sqft_mla)
    WHERE rn = 1),
m_sqft_tla AS (
    SELECT address, mls_no, sqft_tla FROM (
        SELECT address, mls_no, sqft_tla,
               row_number() OVER (PARTITION BY address, mls_no ORDER BY count(*) DESC, sqft_tla) AS rn
        FROM legacy_history WHERE sqft_tla IS NOT NULL GROUP BY address, mls_no, sqft_tla)
    WHERE rn = 1),
m_bedrooms AS (
    SELECT address, mls_no, bedrooms FROM (
        SELECT address, mls_no, bedrooms,
               row_number() OVER (PARTITION BY address, mls_no ORDER BY count(*) DESC, bedrooms) AS rn
        FROM legacy_history WHERE bedrooms IS NOT NULL GROUP BY address, mls_no, bedrooms)
    WHERE rn = 1),
m_bathrooms AS (
    SELECT address, mls_no, bathrooms FROM (
        SELECT address, mls_no, bathrooms,
               row_number() OVER (PARTITION BY address, mls_no ORDER BY count(*) DESC, bathrooms) AS rn
        FROM legacy_history WHERE bathrooms IS NOT NULL GROUP BY address, mls_no, bathrooms)
    WHERE rn = 1),
m_building_age AS (
    SELECT address, mls_no, building_age FROM (
        SELECT address, mls_no, building_age,
               row_number() OVER (PARTITION BY address, mls_no ORDER BY count(*) DESC, building_age) AS rn
        FROM legacy_history WHERE building_age IS NOT NULL GROUP BY address, mls_no, building_age)
    WHERE rn = 1),
m_list_date AS (
    SELECT address, mls_no, list_date FROM (
        SELECT address, mls_no, list_date,
               row_number() OVER (PARTITION BY address, mls_no ORDER BY count(*) DESC, list_date) AS rn
        FROM legacy_history WHERE list_date IS NOT NULL GROUP BY address, mls_no, list_date)
    WHERE rn = 1),
m_assessment AS (
    SELECT address, mls_no, assessment FROM (
        SELECT address, mls_no, assessment,
               row_number() OVER (PARTITION BY address, mls_no ORDER BY count(*) DESC, assessment) AS rn
        FROM legacy_history WHERE assessment IS NOT NULL GROUP BY address, mls_no, assessment)
    WHERE rn = 1),
m_description AS (
    SELECT address, mls_no, description FROM (
        SELECT address, mls_no, description,
               row_number() OVER (PARTITION BY address, mls_no ORDER BY count(*) DESC, description) AS rn
        FROM legacy_history WHERE description IS NOT NULL GROUP BY address, mls_no, description)
    WHERE rn = 1)
SELECT g.address, g.mls_no, m_pid.pid, m_type.type, m_style.style, m_sqft_mla.sqft_mla, m_sqft_tla.sqft_tla, m_bedrooms.bedrooms, m_bathrooms.bathrooms, m_building_age.building_age, m_list_date.list_date, m_assessment.assessment, m_description.description, g.last_update, g.n_obs
FROM g
LEFT JOIN m_pid ON m_pid.address IS NOT DISTINCT FROM g.address AND m_pid.mls_no IS NOT DISTINCT FROM g.mls_no
LEFT JOIN m_type ON m_type.address IS NOT DISTINCT FROM g.address AND m_type.mls_no IS NOT DISTINCT FROM g.mls_no
LEFT JOIN m_style ON m_style.address IS NOT DISTINCT FROM g.address AND m_style.mls_no IS NOT DISTINCT FROM g.mls_no
LEFT JOIN m_sqft_mla ON m_sqft_mla.address IS NOT DISTINCT FROM g.address AND m_sqft_mla.mls_no IS NOT DISTINCT FROM g.mls_no
LEFT JOIN m_sqft_tla ON m_sqft_tla.address IS NOT DISTINCT FROM g.address AND m_sqft_tla.mls_no IS NOT DISTINCT FROM g.mls_no
LEFT JOIN m_bedrooms ON m_bedrooms.address IS NOT DISTINCT FROM g.address AND m_bedrooms.mls_no IS NOT DISTINCT FROM g.mls_no
LEFT JOIN m_bathrooms ON m_bathrooms.address IS NOT DISTINCT FROM g.address AND m_bathrooms.mls_no IS NOT DISTINCT FROM g.mls_no
LEFT JOIN m_building_age ON m_building_age.address IS NOT DISTINCT FROM g.address AND m_building_age.mls_no IS NOT DISTINCT FROM g.mls_no
LEFT JOIN m_list_date ON m_list_date.address IS NOT DISTINCT FROM g.address AND m_list_date.mls_no IS NOT DISTINCT FROM g.mls_no
LEFT JOIN m_assessment ON m_assessment.address IS NOT DISTINCT FROM g.address AND m_assessment.mls_no IS NOT DISTINCT FROM g.mls_no
LEFT JOIN m_description ON m_description.address IS NOT DISTINCT FROM g.address AND m_description.mls_no IS NOT DISTINCT FROM g.mls_no
