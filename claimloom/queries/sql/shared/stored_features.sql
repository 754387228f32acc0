LEFT JOIN ${store} m ON m.feature_view = 'member_features' AND m.entity_id = member_id
LEFT JOIN ${store} p ON p.feature_view = 'provider_features' AND p.entity_id = provider_id
