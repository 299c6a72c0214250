SELECT * FROM {{batch_categories}}
