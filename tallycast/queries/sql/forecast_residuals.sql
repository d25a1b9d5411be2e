-- uses: select_preferred_method, inverse_mse_weights
SELECT product, line, region, period, horizon, actual, forecast, actual - forecast AS residual,
       residual / nullif(sqrt(mse), 0) AS standardised
FROM select_preferred_method JOIN inverse_mse_weights USING (product, line, region, horizon)
WHERE residual IS NOT NULL
