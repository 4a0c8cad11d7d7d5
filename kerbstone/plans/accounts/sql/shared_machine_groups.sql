WITH RECURSIVE uses AS (SELECT DISTINCT user_id, machine_id FROM auth_sessions),
sharing AS MATERIALIZED (
    SELECT DISTINCT a.user_id, b.user_id AS partner FROM uses a JOIN uses b USING (machine_id)),
linked AS (
    SELECT * FROM sharing
    UNION
    SELECT l.user_id, s.partner FROM linked l JOIN sharing s ON s.user_id = l.partner),
members AS (SELECT user_id, min(partner) AS group_id FROM linked GROUP BY ALL),
sizes AS (
    SELECT group_id, count(DISTINCT user_id) AS group_users,
           count(DISTINCT machine_id) AS group_machines
    FROM members JOIN uses USING (user_id) GROUP BY ALL)
SELECT user_id, group_id, group_users, group_machines FROM members JOIN sizes USING (group_id)
