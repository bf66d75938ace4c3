"""The star schema: four dimensions and two fact tables, rebuilt in full from silver."""
