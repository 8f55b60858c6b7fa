{{campaign_fact_rows}}
