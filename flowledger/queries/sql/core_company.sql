-- One flat row per company.
-- uses: exported_records
SELECT entity_id AS dc_id,
       record ->> '$.registration.legalName' AS legal_name,
       record ->> '$.registration.status' AS status,
       record ->> '$.registration.incorporation.country' AS incorporation_country,
       record ->> '$.registration.incorporation.iso2' AS incorporation_iso2,
       record ->> '$.registration.incorporatedOn' AS incorporated_on,
       (record ->> '$.registration.createdEpochMs')::BIGINT AS created_epoch_ms,
       record ->> '$.classification.vertical' AS vertical,
       record ->> '$.classification.industry' AS industry,
       (record ->> '$.regulatory.licensed')::BOOLEAN AS licensed,
       (record ->> '$.workforce.headcount')::BIGINT AS headcount,
       record ->> '$.workforce.headcountBasis' AS headcount_basis,
       record ->> '$.financials.currency' AS financials_currency,
       record ->> '$.financials.annualRevenue' AS annual_revenue,
       record ->> '$.financials.totalAssets' AS total_assets,
       (record ->> '$.footprint.operationCount')::BIGINT AS operation_count,
       CASE WHEN json_type(record, '$.footprint.countriesOfOperation') = 'ARRAY'
            THEN coalesce(array_to_string(record ->> '$.footprint.countriesOfOperation[*]', '|'), '')
       END AS countries_of_operation,
       record ->> '$.relationships.parentGroup.value' AS parent_group_id,
       record ->> '$.relationships.parentGroup.role' AS parent_group_role,
       record ->> '$.attributes' AS attributes_json
FROM exported_records WHERE source = 'companies' AND is_current
