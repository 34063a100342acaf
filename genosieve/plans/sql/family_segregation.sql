WITH members AS (
    SELECT *,
           count(*) FILTER (affected) OVER (PARTITION BY family_id) AS affected_members,
           count(*) FILTER (NOT affected) OVER (PARTITION BY family_id) AS unaffected_members
    FROM biospecimens JOIN {{sequenced}} USING (biospecimen_id)
    WHERE family_id IS NOT NULL AND affected IS NOT NULL)
SELECT family_id, chromosome, start, reference, alternate, affected_members, unaffected_members,
       count(*) FILTER (affected) AS affected_carriers, count(*) FILTER (NOT affected) AS unaffected_carriers,
       affected_carriers = affected_members AND unaffected_carriers = 0 AS segregates
FROM {{finding_carriers}} JOIN members USING (biospecimen_id)
WHERE affected_members >= 1 AND affected_members + unaffected_members >= 2
GROUP BY family_id, chromosome, start, reference, alternate, affected_members, unaffected_members
