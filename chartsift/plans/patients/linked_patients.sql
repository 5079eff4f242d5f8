WITH RECURSIVE
links AS (
    SELECT DISTINCT a.ipp, b.ipp AS other FROM clinical_docs a JOIN clinical_docs b USING (id) WHERE a.ipp <> b.ipp
),
reached AS (
    SELECT ipp, ipp AS other FROM links
    UNION
    SELECT r.ipp, l.other FROM reached r JOIN links l ON l.ipp = r.other
)
SELECT ipp, min(other) AS group_ipp, count(DISTINCT other) AS group_size FROM reached GROUP BY ipp
