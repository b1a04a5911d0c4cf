"""Models that complement the fixed rules: category suggestion, risk scoring, volume forecasting and theme discovery."""
