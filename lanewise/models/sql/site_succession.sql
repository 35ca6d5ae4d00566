-- Walks backwards from the sites at which a chain ends; what is never reached loops.
WITH RECURSIVE chains AS (
    SELECT site_id, if(successor_id IS NULL, 'resolved', 'dangling') AS outcome,
        site_id AS final_site_id, 0::BIGINT AS n_steps
    FROM current_sites
    WHERE successor_id IS NULL OR successor_id NOT IN (SELECT site_id FROM current_sites)
    UNION ALL
    SELECT s.site_id, outcome, final_site_id, n_steps + 1
    FROM chains
    JOIN current_sites s ON s.successor_id = chains.site_id
)
SELECT site_id, coalesce(outcome, 'loop') AS outcome, final_site_id, n_steps
FROM current_sites
LEFT JOIN chains USING (site_id)
