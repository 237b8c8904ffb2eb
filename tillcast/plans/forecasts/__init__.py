"""Jobs that train models, evaluate them on later dates and generate the requested forecasts."""
