SELECT * FROM {{batch_carriers}}
