"""Jobs that compose the operators and write tables.

landing area --prepare--> staging folder --stage--> staging star schema --production--> production star schema
landing area --ingest--> feed tables ----------------------daily----------------------> production star schema
"""
