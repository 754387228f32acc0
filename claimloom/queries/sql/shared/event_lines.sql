(SELECT * FROM (
   SELECT *,
     ${event_fields}
   FROM (
     -- Split as hexadecimal text, so that a line of invalid UTF-8 spares its neighbours.
     SELECT *, TRY_CAST(try(decode(unhex(replace(line, ' ', '')))) AS JSON) AS body
     FROM (
       SELECT topic, msg_ts,
         unnest(string_split(regexp_replace(hex(msg_value), '(..)', '\1 ', 'g'), '0A ')) AS line
       FROM event_messages)))
 WHERE json_type(body) = 'OBJECT' AND number IS NOT NULL)
