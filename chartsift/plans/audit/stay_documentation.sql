WITH counted AS (
    SELECT stay_store_id, entreele, (sortie - entreele + 1)::INT AS stay_days,
           count(*) FILTER (doc_day BETWEEN entreele AND sortie) AS notes,
           coalesce(list(DISTINCT doc_day) FILTER (doc_day BETWEEN entreele AND sortie), []) AS noted,
           count(*) FILTER (type.libelle = 'CR d''anesthésie' AND entreele - doc_day BETWEEN 1 AND 90) AS lookback_notes
    FROM {{audited_stays}} LEFT JOIN (FROM {{dated_documents}} WHERE source = 'CR') ON ipp = patient_ipp
    GROUP BY stay_store_id, entreele, sortie
),
drawn AS (
    SELECT *, array_to_string([if(list_contains(noted, entreele + n::INT), '|', '.') FOR n IN range(stay_days)], '') AS chart
    FROM counted
)
SELECT stay_store_id, stay_days, notes, len(noted)::INT AS documented_days, lookback_notes,
       list_max([length(gap) FOR gap IN string_split(chart, '|')])::INT AS longest_gap
FROM drawn
