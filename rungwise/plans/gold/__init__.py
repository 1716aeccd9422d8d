"""The gold layer: game balance and population analyses over the silver tables."""
