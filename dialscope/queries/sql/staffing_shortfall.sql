SELECT resourcegroupdesc, hour_start, calls, need.agents AS needed,
    coalesce(staffed_seconds / 3600, 0) AS rostered, needed - rostered AS shortfall
FROM {{agents_needed}} need LEFT JOIN {{staffing_occupancy}} USING (resourcegroupdesc, hour_start)
WHERE shortfall > 0
