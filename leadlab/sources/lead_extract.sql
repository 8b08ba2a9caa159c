SELECT *
FROM process_audit
WHERE field2 = :form_id
  AND state_id IN (
    SELECT state_id
    FROM process_state
    WHERE createDate >= CAST(:since AS TIMESTAMP_NTZ)
  )
