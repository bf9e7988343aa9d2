-- One flat row per corporate group.
-- uses: exported_records
SELECT entity_id AS group_id,
       record ->> '$.profile.displayName' AS display_name,
       record ->> '$.profile.description' AS description,
       record ->> '$.profile.lifecycle.status.code' AS status_code,
       (record ->> '$.profile.lifecycle.status.active')::BOOLEAN AS active,
       record ->> '$.profile.lifecycle.createdOn' AS created_on,
       record ->> '$.segmentation.pod' AS pod,
       record ->> '$.segmentation.vertical' AS vertical,
       record ->> '$.segmentation.industry' AS industry,
       record ->> '$.segmentation.commercialTier' AS commercial_tier,
       record ->> '$.attributes' AS attributes_json
FROM exported_records WHERE source = 'groups' AND is_current
