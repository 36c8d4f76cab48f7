"""Master data that the star schema dimensions do not capture: customer history and entity resolution."""
