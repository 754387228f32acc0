SELECT ${served_offer}
FROM (FROM ${offers} UNION ALL FROM ${policy_offers})
WHERE event_ts <= TIMESTAMP '2025-06-30 12:00:00'
QUALIFY row_number() OVER (PARTITION BY feature_view, entity_id ${newest_offer_first}) = 1
