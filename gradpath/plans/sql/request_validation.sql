-- Missing or out-of-rule input fields of every request; 'payload' alone when it does not parse.
WITH c AS (SELECT * FROM ({conformed_requests})),
v AS (SELECT request_id, CASE WHEN parsed THEN {request_field_violations} ELSE ['payload'] END AS violations
      FROM c)
SELECT request_id, len(violations) = 0 AS valid, violations FROM v
