"""MLlib models: the purchase-propensity forest and the product segmentation."""
