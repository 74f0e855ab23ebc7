"""Input readers, the HTML field extractor and the committed table store."""
