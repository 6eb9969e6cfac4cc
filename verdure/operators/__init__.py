"""DataFrame operators: catalog filters, spatial joins, validation, rasters, clouds."""
