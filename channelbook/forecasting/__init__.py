"""Daily sales forecasting for any number of series: weekly STL, then ARIMA(1,1,0) with drift."""
