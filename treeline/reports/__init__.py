"""The five published reports, their snapshot history, and the dashboard panels that query it."""
