{{silver_clean}}
