SELECT * FROM ${nearest_weather}
