"""The jobs: cleaning, star schema, KPI reports, data-quality reports and pipelines."""
