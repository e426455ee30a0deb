"""Jobs that run several layers in order."""
