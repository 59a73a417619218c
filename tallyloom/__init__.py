"""tallyloom: yearly trend analytics for repeated multi-select surveys, on Spark."""
