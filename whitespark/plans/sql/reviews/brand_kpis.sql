SELECT * FROM brand_kpis
