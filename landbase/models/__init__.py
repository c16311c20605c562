"""Feature engineering and MLlib models for record linkage, farm type clustering and nitrate prediction."""
