"""Frozen backbone for extracting feature vectors from batches of image tensors."""

import numpy as np


class OnnxBackbone:
    """Wrapper for a pretrained ONNX model that takes float32 batches in NCHW layout.

    Requires ``onnxruntime`` on the executors. The model is loaded once per task.
    """

    def __init__(self, model: bytes):
        self._model, self._session = model, None

    def __getstate__(self) -> dict:
        return vars(self) | {"_session": None}

    def __call__(self, tensors: np.ndarray) -> np.ndarray:
        if self._session is None:
            import onnxruntime

            options = onnxruntime.SessionOptions()
            options.intra_op_num_threads = 1
            self._session = onnxruntime.InferenceSession(
                self._model, options, ["CPUExecutionProvider"]
            )
        batch = np.ascontiguousarray(tensors.transpose(0, 3, 1, 2), np.float32)
        return self._session.run(None, {self._session.get_inputs()[0].name: batch})[
            0
        ].reshape(len(batch), -1)
