"""The jobs, each a DataFrame transform plus a thin run function that loads
its result into the warehouse and serving store."""
