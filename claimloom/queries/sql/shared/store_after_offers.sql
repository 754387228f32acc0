-- The online store after it has taken each entity's newest row of the relation "offers".
SELECT * EXCLUDE (is_stored)
FROM (
  SELECT *, true AS is_stored FROM ${store}
  UNION ALL
  SELECT ${served_offer}, false
  FROM offers
  QUALIFY row_number() OVER (PARTITION BY feature_view, entity_id ${newest_offer_first}) = 1)
QUALIFY row_number() OVER (
  PARTITION BY feature_view, entity_id ORDER BY event_ts DESC, is_stored DESC) = 1
