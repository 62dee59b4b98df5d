"""ETL loads from the source systems into staging, dimensions, facts and marts."""
