"""Models trained on lake data: rating prediction, recommendations, film attribute prediction and user segmentation."""
