WITH RECURSIVE logins AS (
    SELECT DISTINCT user_id_db AS customer, device_id FROM raw_event WHERE user_id_db <> '' AND device_id <> ''
), neighbors AS (
    SELECT DISTINCT a.customer AS here, b.customer AS there FROM logins AS a JOIN logins AS b USING (device_id)
), reached(customer, origin) AS (
    SELECT here, here FROM neighbors GROUP BY here HAVING min(there) = here
    UNION
    SELECT there, origin FROM reached JOIN neighbors ON here = customer WHERE origin < there
), members AS (
    SELECT 'customer' AS id_type, customer AS member_id, min(origin) AS person_id FROM reached GROUP BY customer
    UNION ALL
    SELECT 'device', device_id, min(origin) FROM logins JOIN reached USING (customer) GROUP BY device_id
)
SELECT
    *,
    count(*) FILTER (id_type = 'customer') OVER (PARTITION BY person_id) AS person_customers,
    count(*) FILTER (id_type = 'device') OVER (PARTITION BY person_id) AS person_devices
FROM members
